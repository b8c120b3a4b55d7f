"""Jobs: each reads the extracts under a folder and runs one report or pipeline."""
