WITH words AS (
    SELECT is_target, doc_id,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT false AS is_target, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark)
), bytes AS (
    SELECT word, [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(word)), '..')] AS octets
    FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    -- CRC-32, bit by bit; 3988292384 is its reversed polynomial.
    SELECT word, xor(4294967295, list_reduce([4294967295] || octets, lambda sum, octet:
        list_reduce([xor(sum, octet)] || range(8), lambda rest, bit: xor(rest >> 1, (rest & 1) * 3988292384))
    )) % 10000 AS bucket
    FROM bytes
), features AS (
    SELECT is_target, doc_id, bucket FROM words JOIN buckets USING (word)
), counts AS (
    SELECT bucket, count_if(is_target)::DOUBLE AS t, count_if(NOT is_target)::DOUBLE AS s FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           ('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), scores AS (
    SELECT *, weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score FROM weights
), draws AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scores WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN draws USING (doc_id)
