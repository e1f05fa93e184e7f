"""Analytics on the member-item borrowing graph."""
