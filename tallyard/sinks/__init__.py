"""Writers for single datasets, atomic multi-table commits and workbooks."""
