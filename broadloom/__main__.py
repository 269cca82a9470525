from broadloom.cli import main

main()
