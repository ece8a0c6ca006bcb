WITH RECURSIVE facts AS MATERIALIZED ({{facts}}), covers AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT speaker, symbol FROM facts
        WHERE speaker_role_v2 = 'analyst' AND speaker NOT IN ('Unknown', 'Unidentified Analyst'))
    QUALIFY count(*) OVER (PARTITION BY speaker) <= 20
), reach(symbol, peer) AS (
    SELECT DISTINCT symbol, symbol FROM facts
    UNION
    SELECT reach.symbol, far.symbol
    FROM reach JOIN covers near ON near.symbol = reach.peer JOIN covers far USING (speaker)
), companies AS (
    SELECT symbol, peer_group, count(*) AS blocks, sum(tone) AS total
    FROM facts JOIN (SELECT symbol, min(peer) AS peer_group FROM reach GROUP BY ALL) USING (symbol)
    GROUP BY ALL
)
SELECT symbol, peer_group, count(*) OVER peers AS group_size, total / blocks AS finbert_mean,
       sum(total) OVER peers / sum(blocks) OVER peers AS group_mean
FROM companies WINDOW peers AS (PARTITION BY peer_group)
