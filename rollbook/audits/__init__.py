"""Data quality audits that explain what the reports silently drop, duplicate or fail to deliver."""
