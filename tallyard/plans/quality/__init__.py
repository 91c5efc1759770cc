"""Data quality audits for records that loads and reports would silently accept or drop."""
