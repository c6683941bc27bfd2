-- The wanted values of every record, as a list of texts in the order of the wanted columns.
SELECT feed, export_no, source_table, file_id, line_no, ordinal,
       list_transform(picked, lambda field, i: CASE
           WHEN wanted[i] IN ('year', 'month', 'day', 'subid') THEN
               CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *')
                    THEN CAST(TRY_CAST(field AS INTEGER) AS VARCHAR) END
           WHEN NOT list_contains([
               '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ], field) THEN field END
       ) AS record
FROM (
    SELECT *, list_transform(wanted, lambda name: fields[list_position(header, name)]) AS picked
    FROM ${source_files}
    JOIN ${split_lines} USING (file_id)
    WHERE len(missing) = 0 AND ordinal > 0
)
