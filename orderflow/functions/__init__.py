"""Column-level rules: JSON access over variants and value cleaning."""
