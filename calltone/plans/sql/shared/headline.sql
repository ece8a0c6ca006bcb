count(DISTINCT ({{call}})) AS calls, count(*) AS blocks, avg(vader) AS vader_mean,
avg(tone) AS finbert_mean, avg(confidence) AS finbert_avg_conf
