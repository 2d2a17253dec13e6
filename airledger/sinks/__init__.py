"""Writers for documents, stored tables and deliveries; each one is safe to retry."""
