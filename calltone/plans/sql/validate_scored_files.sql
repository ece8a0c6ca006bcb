SELECT file_id, file_name, status, missing_columns,
       if(status = 'ok', count(accepted), NULL) AS records,
       if(status = 'ok', count(*) FILTER (NOT accepted), NULL) AS rejected_records,
       if(status = 'ok',
          count(*) FILTER (accepted AND sentiment_vader + finbert_confidence IS NULL),
          NULL) AS coerced_records
FROM ({{csv_headers}}) LEFT JOIN ({{csv_records}}) USING (file_id)
GROUP BY file_id, file_name, status, missing_columns
