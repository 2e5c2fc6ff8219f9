"""Incremental tallies over tables read as streams."""
