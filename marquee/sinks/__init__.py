"""Writers: CSV and text folders, object copies, replaced and versioned tables."""
