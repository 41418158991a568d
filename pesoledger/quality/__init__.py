"""Data quality audits and profiles that find rows reports would drop, duplicate or misformat."""
