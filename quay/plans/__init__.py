"""Named jobs: each takes a session and the folder holding the landing tables.

Every job reads whole tables from that folder (``<folder>/<table>.parquet``)
and returns a DataFrame; jobs that also write (catalog state, converted files,
dead letters, streams) put their output under the session's shared folder.
"""
