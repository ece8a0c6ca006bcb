-- Expression over blocks and finbert_avg_conf.
CASE WHEN blocks >= 200 AND round(finbert_avg_conf, 9) >= 0.75 THEN 'High'
     WHEN blocks >= 50 AND round(finbert_avg_conf, 9) >= 0.60 THEN 'Medium'
     ELSE 'Low' END
