"""Jobs that write: landing, publishing, the monthly batch and per-run folders."""
