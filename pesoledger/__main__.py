from pesoledger.cli import main

main()
