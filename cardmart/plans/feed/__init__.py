"""Raw CSV ingestion and validation: staging, date repair, quarantine and transaction id triage."""
