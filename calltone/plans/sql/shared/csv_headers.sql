SELECT file_id, file_name, header,
       array_to_string(list_filter(
           ['symbol', 'company_name', 'year', 'quarter', 'date', 'speaker', 'speaker_role',
            'clean_text', 'block_length', 'sentiment_vader', 'finbert_sentiment',
            'finbert_confidence'],
           lambda name: list_contains(header, name) IS NOT TRUE), ',') AS missing_columns,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN missing_columns != '' THEN 'missing_columns' ELSE 'ok' END AS status
FROM scored_csv_files
LEFT JOIN (SELECT file_id, fields AS header FROM ({{csv_lines}}) WHERE line = 1) USING (file_id)
