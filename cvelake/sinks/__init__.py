"""Writers: sharded JSON Lines exports, the manifest and CSV extracts."""
