"""Writers for detection output: report documents, JSON-lines logs and the alert outbox."""
