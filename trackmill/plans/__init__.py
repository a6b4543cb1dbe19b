"""The medallion layers: raw exports, silver tables, gold summaries, and their refresh."""
