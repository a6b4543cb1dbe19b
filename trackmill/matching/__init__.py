"""Record matching for reissues, duplicate profiles and similar tracks."""
