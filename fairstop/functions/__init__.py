"""Row-level expressions for time, text, JSON and geometry. All of them run inside the JVM."""
