"""Writers of text outputs: delimited lines, single files, per-input folders, console."""
