-- The records of the files with a sound header; an unreadable score is null.
SELECT * REPLACE (
           TRY_CAST(regexp_extract(sentiment_vader, number, 1) AS DOUBLE) AS sentiment_vader,
           TRY_CAST(regexp_extract(finbert_confidence, number, 1) AS DOUBLE) AS finbert_confidence),
       fits AND list_bool_and(list_transform([year, quarter, block_length],
                    lambda field: field IS NULL OR regexp_full_match(field, '[+-]?\d+')))
            AND (date IS NULL OR date IS NOT DISTINCT FROM
                 strftime(try_strptime(date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')) AS accepted
FROM (
    SELECT file_id, len(fields) = len(header) AS fits,
           '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$' AS number,
           fields[list_position(header, 'symbol')] AS symbol,
           fields[list_position(header, 'company_name')] AS company_name,
           fields[list_position(header, 'year')] AS year,
           fields[list_position(header, 'quarter')] AS quarter,
           fields[list_position(header, 'date')] AS date,
           fields[list_position(header, 'speaker')] AS speaker,
           fields[list_position(header, 'speaker_role')] AS speaker_role,
           fields[list_position(header, 'clean_text')] AS clean_text,
           fields[list_position(header, 'block_length')] AS block_length,
           fields[list_position(header, 'sentiment_vader')] AS sentiment_vader,
           fields[list_position(header, 'finbert_sentiment')] AS finbert_sentiment,
           fields[list_position(header, 'finbert_confidence')] AS finbert_confidence
    FROM ({{csv_lines}}) JOIN ({{csv_headers}}) USING (file_id)
    WHERE status = 'ok' AND line > 1
)
