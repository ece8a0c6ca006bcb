SELECT * EXCLUDE (dataset_split) FROM transcript_feed WHERE dataset_split = 'train'
