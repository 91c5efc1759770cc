"""Per-file decoders that ``files.decode_files`` runs on the executors.

These modules are pickled by value with the tasks, so they must not import from the package.
"""
