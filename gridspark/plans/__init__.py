"""End-to-end pipelines composed from operators, each one lazy DataFrame plan."""
