SELECT * FROM ${dim_localization}
