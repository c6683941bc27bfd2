SELECT feed, export_no, competition_id,
       struct_pack(competition_name, city_name, country_id, start_year, start_month, start_day)
           AS attributes
FROM ${competition_records}
WHERE competition_id IS NOT NULL
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY file_id, competition_id)
