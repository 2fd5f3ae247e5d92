"""Structured Streaming jobs that keep results current as files arrive.

Every job takes a streaming source DataFrame, an output folder and a
checkpoint folder; restarting from the same checkpoint resumes without lost
or repeated input. Results are read back with the matching ``read_*``
function.
"""
