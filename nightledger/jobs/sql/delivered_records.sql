-- Every record of the delivered files, the header at position 1. In cells, null tokens are null.
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY position) AS header,
       list_transform(fields, lambda text: if(text IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ), NULL, text)) AS cells
FROM (SELECT file_id, kind, position,
             list_transform(
                 regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1),
                 lambda text: if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)) AS fields
      FROM (SELECT file_id, kind, unnest(records) AS record,
                   generate_subscripts(records, 1) AS position
            FROM (SELECT file_id, kind,
                         regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
                             AS records
                  FROM raw_files)))
