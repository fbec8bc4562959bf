"""Operations on large text corpora: deduplication, filtering, scanning, scoring and encoding."""
