"""Text analytics on listing descriptions: vocabulary, keywords, phrases and prices by term."""
