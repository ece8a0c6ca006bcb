SELECT * FROM ({{call_metrics}}) ORDER BY {{call}}
