"""Structured Streaming versions of the loads and reports.

Submissions can arrive weeks late and must still be counted, so no job sets a watermark. Each
``start_`` function takes its input streams and a folder, stores its checkpoint and tables there,
and resumes from them on restart. Results do not depend on arrival order or batch boundaries.
"""
