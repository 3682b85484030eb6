"""Column expressions. Everything here runs in the JVM and never shuffles."""
