"""Writers: CSV and JSON Lines downloads, one folder of part files per export."""
