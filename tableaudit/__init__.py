"""Growth, freshness, integrity and volume audits of large related tables, on Apache Spark."""

from tableaudit.periods import Period
from tableaudit.sources.tables import Tables, load_tables
from tableaudit.spec import DNS_STORE, AuditSpec, Side

__all__ = ["DNS_STORE", "AuditSpec", "Period", "Side", "Tables", "load_tables"]
