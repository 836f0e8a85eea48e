"""Training-data preparation for language models: cleaning, deduplicating, splitting
and packing large text tables, as operators on DataFrames."""
