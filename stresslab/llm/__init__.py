"""Text preparation for language-model training corpora: quality rules, toxicity, decontamination,
near-duplicate joins, source mixing, sharding, tool-call formatting, page extraction, URL filters
and credential scans, each a DataFrame job that works over whole tables."""
