SELECT l.*, c.finbert_sentiment, c.finbert_confidence
FROM lexicon_scored l JOIN classifier_scored c ON {{same_block}}
