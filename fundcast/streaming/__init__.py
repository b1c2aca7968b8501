"""Structured Streaming versions of the load: detail responses are processed as they
arrive, with checkpointed progress so a stopped stream resumes without loss or
double counting."""
