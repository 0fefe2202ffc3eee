"""The jobs end to end, staged runs, incremental state and the ready-made queries."""
