WITH counts AS (
    SELECT 'transcript_feed' AS table_name, {{null_counts}} FROM transcript_feed
    UNION ALL BY NAME
    SELECT 'transcripts' AS table_name, {{null_counts}} FROM transcripts
    UNION ALL BY NAME
    SELECT 'clean_blocks' AS table_name, {{null_counts}} FROM clean_blocks
    UNION ALL BY NAME
    SELECT 'lexicon_scored' AS table_name, {{null_counts}} FROM lexicon_scored
    UNION ALL BY NAME
    SELECT 'classifier_scored' AS table_name, {{null_counts}} FROM classifier_scored
    UNION ALL BY NAME
    SELECT 'scored_blocks' AS table_name, {{null_counts}} FROM scored_blocks
    UNION ALL BY NAME
    SELECT 'scored_csv_files' AS table_name, {{null_counts}} FROM scored_csv_files
    UNION ALL BY NAME
    SELECT 'word_forms' AS table_name, {{null_counts}} FROM word_forms
    UNION ALL BY NAME
    SELECT 'tone_lexicon' AS table_name, {{null_counts}} FROM tone_lexicon
    UNION ALL BY NAME
    SELECT 'classifier_weights' AS table_name, {{null_counts}} FROM classifier_weights
    UNION ALL BY NAME
    SELECT 'report_selections' AS table_name, {{null_counts}} FROM report_selections
)
SELECT * FROM counts
UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
