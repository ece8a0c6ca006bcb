avg(tone) AS finbert_mean, avg(pos) AS finbert_pos, avg(neg) AS finbert_neg,
avg(neu) AS finbert_neu, avg(confidence) AS finbert_avg_conf
