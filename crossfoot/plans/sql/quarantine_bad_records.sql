SELECT request_id, Datasource, record_no,
       CASE WHEN len(fields) > width THEN 'too_many_fields'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN list_count(written) > list_count(understood) THEN 'bad_number'
            WHEN typed_date IS NOT NULL AND ($parsed_date) IS NULL THEN 'bad_date' END AS reason,
       len(fields)::INT AS field_count, len(fields) <= width AS kept, raw_record
FROM (SELECT *, trim(fields[if(width = 9, 2, 8)], ' ') AS typed_date,
             if(width = 9, fields[6:9], [fields[7]] || fields[12:18]) AS written,
             if(width = 9, amounts[6:9], [amounts[7], num, rate] || amounts[14:18]) AS understood
      FROM ($upload_records)
      WHERE header_fields = width AND record_no > 0)
WHERE reason IS NOT NULL
