SELECT * FROM ${fact_attendance}
