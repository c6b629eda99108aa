"""DataFrame-to-DataFrame operators: staging views, marts, loads and checks."""
