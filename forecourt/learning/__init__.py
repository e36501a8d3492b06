"""Machine learning models for listings: prices, bands, slow sellers, segments and topics."""
