SELECT DISTINCT ON (year, quarter, kind) year, quarter, kind, call_key, blocks, finbert_mean
FROM (SELECT *, unnest(['best', 'worst']) AS kind FROM ({{call_tones}}))
ORDER BY if(kind = 'best', -1, 1) * round(finbert_mean, 9), blocks DESC, call_key
