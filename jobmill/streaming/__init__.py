"""Structured Streaming versions of the batch jobs, for logs that arrive continuously as files.

Each job starts a query and returns it. By default the query processes all available data and stops, which suits a
scheduled run; given a trigger interval in `every`, such as '5 minutes', it keeps running. The checkpoint is stored in
the job's output directory, and restarting on that directory resumes without losing or duplicating rows. No job drops
late data.
"""
