"""Feed descriptions, table loading and delivered-file parsing."""
