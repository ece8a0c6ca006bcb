"""Jobs that incrementally update a table as files arrive, with exactly-once semantics across restarts.

Each run processes the files that have arrived since the previous run and then returns, so a job can
be triggered by any scheduler, at any frequency, and safely interrupted at any time.
"""
