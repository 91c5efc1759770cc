"""The repair warehouse: an order fact table with six dimensions, and a normalized alternative.

Functions in this package expect ``tasks`` with the ``task_rows`` schema, ``employees`` with
the raw staff schema, and ``clients`` as returned by ``landing.clients.parse_clients``.
"""
