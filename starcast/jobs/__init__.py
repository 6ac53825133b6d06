"""Jobs that persist their output: prediction runs, stored tables and published models."""
