"""DataFrame operators that are independent of the sales domain and stay parallel under data skew."""
