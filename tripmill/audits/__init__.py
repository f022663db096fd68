"""Data quality audits. They report issues in the data without failing on them."""
