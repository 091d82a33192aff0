"""Relational building blocks of the reports: reconciliation, wallet activity and totals."""
