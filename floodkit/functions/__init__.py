"""Column functions: JVM geometry functions (``geo``) and attribute expressions (``attributes``)."""
