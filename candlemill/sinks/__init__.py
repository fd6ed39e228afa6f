"""Writers. Output goes to a new directory and is published by a commit marker; nothing is overwritten or deleted."""
