SELECT DISTINCT ON (selection_id, kind) selection_id, kind, {{trace_id}} AS call_key,
       total_blocks AS blocks, finbert_mean
FROM (SELECT *, unnest(['best', 'worst']) AS kind FROM ({{slice_metrics}}))
ORDER BY if(kind = 'best', -1, 1) * round(finbert_mean, 9), blocks DESC, call_key
