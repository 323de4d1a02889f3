"""Statement ingestion: parse delivered files into named columns and convert text into typed tables."""
