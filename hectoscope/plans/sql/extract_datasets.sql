SELECT * EXCLUDE nunique FROM $column_counts
