"""Jobs over the HR migration tables: extracts, audits and diagnostics."""
