"""Tables maintained incrementally by Structured Streaming.

Corrections arrive years late and station clocks can be decades off, so these streams use no
watermarks: late data is never dropped, and results do not depend on arrival order.
"""
