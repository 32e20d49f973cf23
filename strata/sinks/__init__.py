"""Writers that replace whole datasets or single days and count what they wrote."""
