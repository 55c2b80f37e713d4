"""Reading input tables and crawler exports, and writing results."""
